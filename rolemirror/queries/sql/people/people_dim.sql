-- uses: usable_mentions
SELECT user_id, fullname
FROM usable_mentions
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY role = 'cfo' DESC, line_no DESC, list_pos DESC) = 1
