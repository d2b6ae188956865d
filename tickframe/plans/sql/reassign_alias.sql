-- Link table after pointing every pair with a DAX-like symbol to the lowest alias named DAX.
WITH target AS (SELECT CAST(coalesce((SELECT min(alias_id) FROM aliases WHERE alias = 'DAX'),
                                     (SELECT coalesce(max(alias_id), 0) + 1 FROM aliases)) AS INTEGER) AS id),
moved AS (SELECT pair_id FROM pairs WHERE symbol IN ('GER30', 'DE30EUR', 'GER40.cash', 'DAX40', 'GRX'))
SELECT pair_id, alias_id FROM pair_aliases WHERE pair_id NOT IN (SELECT pair_id FROM moved)
UNION
SELECT pair_id, (SELECT id FROM target) FROM moved
