"""Sources and sinks: tables, the JSON landing lake, the image store."""
