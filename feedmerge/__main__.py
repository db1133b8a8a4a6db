from feedmerge.cli import main

main()
