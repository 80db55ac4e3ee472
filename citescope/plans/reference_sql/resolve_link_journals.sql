SELECT doi, journal, issn FROM journal_map
