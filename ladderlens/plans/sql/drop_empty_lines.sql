SELECT line_id, file_name, line FROM battle_lines WHERE NOT regexp_full_match(line, '[ \t\r\n]*')
