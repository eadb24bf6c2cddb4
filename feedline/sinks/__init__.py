"""Writers: per-batch changelogs, exactly-once topic folders, Kafka, console with capture."""
