-- Message texts read back from the topic: one per published record.
SELECT value FROM ({relay_records})
