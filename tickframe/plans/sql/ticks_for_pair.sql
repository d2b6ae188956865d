-- All ticks of pair 2.
SELECT * FROM ticks WHERE pair_id = 2
