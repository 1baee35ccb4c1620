"""Column -> Column helpers. All are built-in Spark expressions, so they stay
inside whole-stage code generation; only ``distributions`` is numpy code, used
on executors by the grouped solvers."""
