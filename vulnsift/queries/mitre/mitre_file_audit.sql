-- uses: mitre_decoded_files
SELECT file_path, file_status, byte_size FROM mitre_decoded_files
