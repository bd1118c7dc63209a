"""The analytics as DataFrame -> DataFrame operators over many symbols at once."""
