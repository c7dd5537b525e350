"""Sources and sinks: input tables, the topic log, the text archive and the keyed table."""
