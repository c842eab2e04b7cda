"""Sources and sinks: raw tables, the layered lake, landing, copies, exports and database links."""
