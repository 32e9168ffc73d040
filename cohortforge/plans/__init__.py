"""The layers as Spark plans (bronze, silver, gold, the dated run) and the named jobs."""
