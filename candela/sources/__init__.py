"""Readers with declared schemas, and the rules that turn raw vendor rows into clean bars."""
