"""Jobs that apply stages and user-defined functions to archived point clouds and vehicle scans."""
