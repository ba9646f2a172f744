"""Generic DataFrame steps: snapshots, changes, top-k, joins to keys, quarantine, merges, numbering."""
