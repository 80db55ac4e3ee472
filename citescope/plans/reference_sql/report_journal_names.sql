SELECT issn, name FROM report_names
