"""Ready-to-run jobs taking ``(spark, root)``; ``root`` holds the raw tables."""
