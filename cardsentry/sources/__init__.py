"""Sources and sinks: landed tables, the transaction and alert feeds, the location store."""
