"""Sources and sinks: landed extract lines, CSV files, and the versioned table store."""
