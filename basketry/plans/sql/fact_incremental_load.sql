SELECT * EXCLUDE (run_no, mark, is_missed) FROM marked_fact WHERE NOT is_missed
