"""Tables that jobs persist on a shared file system."""
