"""Running streams to the end of their input, staging input in waves, the streaming board."""
