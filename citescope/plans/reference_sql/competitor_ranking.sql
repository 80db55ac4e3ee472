SELECT journal, issn, "references", citations, total_score, rank FROM ranking
