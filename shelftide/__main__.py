from shelftide.cli import main

main()
