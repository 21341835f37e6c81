"""The few NumPy routines that tasks and model-sized solves share."""
