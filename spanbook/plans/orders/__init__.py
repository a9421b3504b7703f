"""Drink orders: order intake from form runs, nutrition lookups and demand reports."""
