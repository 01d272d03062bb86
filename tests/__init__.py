"""Tests for chargebook. All hospitals, payers, sites and prices are fictional."""
