"""Models trained on historical hospital data.

Each has a training function that fits on an earlier period and a separate scoring function, so a
model can be saved and applied later. Model size does not grow with the data.
"""
