SELECT movement_id, amount, rate,
       if(rate = 0, 0, round_even(
           ((amount * 1000000000000)::HUGEINT // (rate * 10000)::HUGEINT) * 0.00000001, 2
       ))::DECIMAL(28, 2) AS base
FROM {attach_rules}
