SELECT DISTINCT * FROM tick_changes
