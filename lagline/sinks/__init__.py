"""Output sinks: dated landing directories, persisted tables and the layered warehouse."""
