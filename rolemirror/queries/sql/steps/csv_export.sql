SELECT nullif(COLUMNS(* EXCLUDE (line_no)), '') AS "\0" FROM target_profiles
