"""Helper for measuring a function's Python and NumPy memory allocations."""

import tracemalloc


def measure_peak_memory(func, *args):
    """Call ``func`` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
