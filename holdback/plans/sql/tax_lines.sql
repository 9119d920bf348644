-- Each line of the withholding accounts once.
SELECT DISTINCT * FROM movements WHERE account LIKE '2519%'
