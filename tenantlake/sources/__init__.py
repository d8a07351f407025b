"""Sources: the landing zone (files, lines, records) and generated tenant rows."""
