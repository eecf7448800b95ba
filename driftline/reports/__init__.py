"""Reporting tables for the dashboards and the written report."""
