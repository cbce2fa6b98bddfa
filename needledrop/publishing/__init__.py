"""Jobs that publish player events, camera frames and binary files to topics."""
