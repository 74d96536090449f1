"""DataFrame -> DataFrame operators over readings, messages, gates and text."""
