"""Writers: result folders, report files and snapshot files."""
