"""The jobs' logic: staging, loads, file-by-file loading, reports and feed audits."""
