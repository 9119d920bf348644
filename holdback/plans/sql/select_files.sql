SELECT file_path, modified_at FROM {select_payables_files}
