SELECT movement_id, amount, sign, (amount::DECIMAL(24, 2) * sign)::DECIMAL(24, 2) AS withheld
FROM {attach_rules}
