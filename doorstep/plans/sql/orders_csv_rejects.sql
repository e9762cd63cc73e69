SELECT line_id, file_name, reason, bad_column, raw_line FROM {judged_export_lines} WHERE reason IS NOT NULL
