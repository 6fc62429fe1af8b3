"""Generic, skew-tolerant DataFrame operators. None collects a whole group in one task, even for a hot key."""
