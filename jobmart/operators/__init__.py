"""DataFrame -> DataFrame operators: merges, keys, running totals, frame helpers."""
