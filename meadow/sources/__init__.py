"""Readers that turn raw inputs (text lines, CSV lines, link lines) into typed tables."""
