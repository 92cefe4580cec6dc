"""What jobs need from their surroundings: a session, file operations, shared working folders and threads."""
