"""Reading catalogue inputs: file listings, format sniffing and document scans."""
