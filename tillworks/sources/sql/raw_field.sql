fields[list_position(headers, '$1')]
