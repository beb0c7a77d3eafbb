"""Marine station statistics.

A marine station can report every minute, so these plans avoid sorting a station's full history in a single
task. Order-dependent operations use ``obsflow.operators.sequences``.
"""
