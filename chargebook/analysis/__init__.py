"""Analysis of the normalised price table: summary reports and hospital and payer comparisons."""
