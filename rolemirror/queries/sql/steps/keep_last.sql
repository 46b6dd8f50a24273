-- uses: usable_mentions
SELECT user_id, role, fullname
FROM usable_mentions
QUALIFY row_number() OVER (PARTITION BY user_id, role ORDER BY line_no DESC, list_pos DESC) = 1
