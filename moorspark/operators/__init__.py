"""DataFrame-to-DataFrame operators: ingest, migration, grouping, re-sampling, images, metadata."""
