SELECT position, journal, issn, "references", citations, total_score FROM top
