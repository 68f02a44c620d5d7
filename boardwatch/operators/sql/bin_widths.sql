-- The automatic bin widths: 1, 2, 5, 10, 20, 50 and so on.
SELECT unnest([1, 2, 5]) * (10 ** range)::BIGINT AS width FROM range(10)
