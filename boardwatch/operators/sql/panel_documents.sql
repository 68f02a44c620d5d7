-- Each saved panel with every document of the indices that it matches.
SELECT *
FROM panel_defs
JOIN {{all_indices_scan}}
  ON regexp_full_match(index_name, replace(regexp_escape(index_pattern), '\*', '.*'))
