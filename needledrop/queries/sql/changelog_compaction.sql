SELECT * FROM compacted_changelog
