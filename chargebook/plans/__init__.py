"""Pipeline jobs. Each reads its inputs, writes its outputs and reports the result."""
