"""Jobs: ``lake_queries`` holds one ``(spark, lake_dir)`` function per query; ``etl``, ``analysis``
and ``enrichment`` hold the jobs that write tables and result folders."""
