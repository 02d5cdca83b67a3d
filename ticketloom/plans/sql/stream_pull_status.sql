${pull_status}
