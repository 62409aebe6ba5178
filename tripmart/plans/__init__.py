"""Layer builders (bronze, silver, gold), reports, audits, the staged refresh and runnable jobs."""
