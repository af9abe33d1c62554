"""Inputs: raw grids, the delivery listing, the customer master and workbook files."""
