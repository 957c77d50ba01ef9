"""Readers and writers for the file formats used to exchange data with other systems."""
