from tripwright.cli import main

main()
