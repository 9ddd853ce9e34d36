"""Jobs: functions of ``(spark, source_dir)`` that read the raw tables and run one report or step."""
