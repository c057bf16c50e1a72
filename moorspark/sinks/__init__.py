"""Writers for files with exact names: merged logs, images, metadata files and copies."""
