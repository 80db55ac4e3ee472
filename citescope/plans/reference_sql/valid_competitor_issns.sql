SELECT issn, first_position FROM valid
