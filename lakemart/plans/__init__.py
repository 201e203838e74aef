"""Jobs that tie the operators together: table writes, stages, release, runnable jobs."""
