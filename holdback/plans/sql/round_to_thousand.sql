SELECT *, round_even(closing, -3)::BIGINT AS rounded FROM balances
